"""Reading and writing tables: payload decoding, stores, per-key series files, listings."""
