"""Column expressions used by the operators. All are built-in Spark SQL functions, so they run
JVM-side; none of them is a Python UDF."""
