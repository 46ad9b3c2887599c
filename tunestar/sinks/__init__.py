"""Writers: Parquet (plain and partitioned), quoted CSV and JDBC export."""

__all__ = []
