"""Where feed data comes from and where cleaned data goes."""
