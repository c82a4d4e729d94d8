"""Generic DataFrame operators: group filters, maxima and line checks."""
