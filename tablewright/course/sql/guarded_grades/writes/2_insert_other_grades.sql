INSERT INTO grades BY NAME SELECT * FROM gradebook ANTI JOIN grades USING (grade_id);
