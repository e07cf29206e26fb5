"""Table readers, ingest and the workbook decoder."""
