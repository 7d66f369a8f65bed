"""Layer plans, index snapshots and ready-to-run jobs."""
