"""Risk tiering, suspicious activity detection and audit sampling for confirmed payments."""
