"""Warehouse jobs, delivery profiling and analytical reports."""
