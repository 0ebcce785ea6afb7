"""Executive reports as rows of nested structs, their text rendering, and the jobs that publish them."""
