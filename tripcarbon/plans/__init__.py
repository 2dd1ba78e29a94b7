"""Plans: the fleets, the stage-by-stage pipeline, shared stage tables and runnable jobs."""
