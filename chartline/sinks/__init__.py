"""Writers for catalog tables, CSV reports and quarantined files."""
