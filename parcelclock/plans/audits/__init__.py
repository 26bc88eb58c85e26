"""Data quality audits that detect source issues before they mislead report consumers."""
