"""Generic DataFrame operators; every one takes column names as arguments."""
