"""DataFrame transformations for the forecast and its reports."""
