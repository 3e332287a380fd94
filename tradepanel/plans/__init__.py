"""End-to-end jobs composed from the operators, each runnable against a store folder."""
