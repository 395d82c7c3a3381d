UPDATE grades SET points = points + 5;
