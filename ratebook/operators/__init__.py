"""Generic DataFrame operators, free of insurance names."""
