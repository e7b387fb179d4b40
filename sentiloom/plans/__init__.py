"""End-to-end jobs: each ``run_*`` function reads the stored tables from a data folder
and returns the job's result as a DataFrame."""
