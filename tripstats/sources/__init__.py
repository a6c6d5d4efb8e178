"""Sources and sinks: parquet tables, exported CSV lines, workbook rows, CSV folders."""
