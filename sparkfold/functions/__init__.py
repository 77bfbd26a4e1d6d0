"""Column functions built from Spark built-ins: pair parsing, vector maths,
label recoding, quantization and score pairing."""
