"""Data quality: anomaly tables, daily checks, monitoring metrics and source feed audits."""
