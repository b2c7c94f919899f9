"""Structured Streaming jobs: incremental ingest, the streamed fact upsert,
the online feature view and the job-health alarms."""
