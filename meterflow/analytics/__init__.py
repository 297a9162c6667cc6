"""Half-hourly analytics at the system, unit and network level."""
