"""Multi-step jobs: the readings ETL, the quality monitor, deployment checks and loads."""
