"""End-to-end plans: monthly panel, feature table, model matrices, profiles and exports."""
