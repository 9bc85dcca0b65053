"""Provider master data management and shared-patient network analysis."""
