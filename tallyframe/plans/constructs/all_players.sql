SELECT p.* FROM players p
