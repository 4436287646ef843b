"""Entry points that read a folder of tables and run one job, returning a DataFrame."""
