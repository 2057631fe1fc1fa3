"""Column expressions (text parsing, byte codecs) and shipping of Python callbacks to executors."""
