"""Writers: hourly text archives, topic records, JDBC tables, per-task writers and catalog tables."""
