"""Input tables, the response store, and decoders that turn responses into raw rows."""
