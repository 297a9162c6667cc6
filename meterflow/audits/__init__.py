"""Audits of data that is missing, duplicated or dropped upstream of the fact table."""
