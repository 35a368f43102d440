"""Sources and sinks: input tables, rule text and long-form ingest, snapshots,
latest-record tables."""
