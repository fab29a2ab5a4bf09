"""Sources and sinks: raw extracts, CSV landings and published tables."""
