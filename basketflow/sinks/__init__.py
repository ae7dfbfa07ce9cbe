"""Writers: the escaped event log, catalog tables and JDBC export."""
