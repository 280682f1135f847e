"""Structured Streaming versions of the landing and sync jobs.

What a job remembers from batch to batch (which records it has landed, the newest
state of each id) lies in Spark's state store and its checkpoint.  Landed rows are
appended by Spark's file sink.  Synced tables are snapshots, one version per batch;
a batch that runs again after a failure writes its version again.  So a restart
neither loses nor repeats any effect.

For tables of many millions of ids, keep the state on disk: set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""
