"""Reading landed feed documents and the snapshot history; writing tables."""
