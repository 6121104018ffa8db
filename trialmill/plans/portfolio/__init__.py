"""Trial portfolio analysis by study type, design, intervention and sponsor."""
