"""Row-level features for confirmed payments, computed over each sender's history and across all payments."""
