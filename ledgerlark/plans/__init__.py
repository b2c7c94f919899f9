"""Jobs that wire operators to tables: from a folder of raw feeds to results,
including the jobs that store, publish, upsert and backfill."""
