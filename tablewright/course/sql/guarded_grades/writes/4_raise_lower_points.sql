UPDATE grades SET points = points + 5 WHERE points <= 95;
