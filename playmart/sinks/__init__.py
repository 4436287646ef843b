"""Writers: quoted CSV, Parquet datasets, keyed layouts and catalog tables."""
