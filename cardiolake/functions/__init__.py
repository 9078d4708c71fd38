"""Column-level expressions: text reading, dates, clinical codes and measures."""
