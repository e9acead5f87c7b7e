"""Plans that publish tables: the table layer and the refresh, increment, backfill and repair jobs."""
