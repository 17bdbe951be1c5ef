"""The stock ledger being migrated: change processing, summaries, SQL queries and count files."""

# Columns that can be used to export the ledger in date windows.
DATE_COLUMNS = ("move_date", "booked_at")
