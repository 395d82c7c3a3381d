-- Only A to Z are lower-cased, so that the result is the same in every locale.
UPDATE grades
SET status = translate(trim(status), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz');
