"""Customer analytics. Orders have no customer key, so customers are identified by name unless stated otherwise."""
