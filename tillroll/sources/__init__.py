"""Readers and writers: the invoice-line export, the run log, layer tables."""
