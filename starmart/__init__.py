"""starmart: a PySpark library that turns dirty production-batch deliveries into a
star-schema warehouse for quality and sustainability analysis, plus reports over it.

Everything is built from DataFrame operations so Catalyst plans and distributes the work:

* ``starmart.functions`` - column expressions (trimming, title casing, parsing, hashed draws).
* ``starmart.sources``   - reading, validating, landing and exporting raw deliveries; table storage.
* ``starmart.operators`` - table operators: cleansing, keys and deduplication, noise, integrity checks.
* ``starmart.plans``     - warehouse jobs (clean, dimensions, fact, rebuild, incremental load),
                           delivery profiling and analytical reports over the star schema.
* ``starmart.streaming`` - Structured Streaming versions of landing and loading.
* ``starmart.jobs``      - one callable per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
