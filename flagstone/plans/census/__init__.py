"""Census persons: recoding and fifteen questions about work, education and income."""
