"""Jobs that track changes across event versions."""
