"""File-arrival streams into the raw trip table and the daily statistics."""
