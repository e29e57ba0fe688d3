"""refwatch: a Spark-native audit of gym member-referral programmes.

The package turns raw referral exports into typed tables, local times,
one-row-per-key histories, one wide row per referral, business-rule verdicts
and explanations, a 22-column report, column profiles and documentation
tables.  Everything is a lazy DataFrame plan built from native Spark
expressions, so the same code runs on a laptop and on a cluster.

Layout:

* ``refwatch.functions`` - column expressions (null tokens, time parsing,
  flags, title case, zones).
* ``refwatch.sources`` - declared schemas, table loading and CSV I/O.
* ``refwatch.operators`` - DataFrame -> DataFrame building blocks.
* ``refwatch.plans`` - whole jobs that take ``(spark, data_dir)``.
* ``refwatch.streaming`` - Structured Streaming versions of the upserting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
