"""Data quality checks for the stored responses and archived feeds."""
