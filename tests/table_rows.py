"""Rows of a DataFrame in a comparable form."""


def rows(df, *cols):
    cols = cols or df.columns
    out = []
    for r in df.collect():
        out.append(tuple(bytes(r[c]) if isinstance(r[c], (bytearray, memoryview)) else r[c] for c in cols))
    return sorted(out, key=repr)
