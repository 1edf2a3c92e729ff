"""Apply staged rows and the database's change data capture (CDC) feed to stored tables."""
