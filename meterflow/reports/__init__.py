"""Dashboard metrics, computed from the unit-month summary instead of the fact table."""
