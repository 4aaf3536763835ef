"""Readers and writers: the interaction log, the dimensions and the warehouse."""
