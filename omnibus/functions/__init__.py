"""Column expressions shared by the analyses (dates, times, labels, codes)."""
