"""Summary statistics for common exploratory charts, as small tables for any plotting tool."""
