"""Per-domain DataFrame transformations. Each takes and returns a DataFrame
and works unchanged on batch and streaming frames unless it says otherwise."""
