"""The merge plan (positions, parts, batches), its delivery, and composite reports."""
