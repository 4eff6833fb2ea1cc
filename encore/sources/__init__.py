"""Table readers and the parsing of raw login payloads."""
