"""Jobs and reports on road accidents and road-condition surveys."""
