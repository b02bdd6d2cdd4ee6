"""Writers for stored tables, report files and downstream systems."""
