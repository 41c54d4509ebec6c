"""Inputs and outputs: inbox CSV lines, zip archives, the versioned table store, CSV export."""
