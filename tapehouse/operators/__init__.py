"""DataFrame transformations for catalogs and series. Each processes all keys in one query plan."""
