"""Writers: key/value text, line files and cell tables."""
