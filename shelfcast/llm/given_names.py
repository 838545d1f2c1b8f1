"""Frequent given names by gender and script. Every name stands in one list only, as surrogates are dealt within a list.

Names that are also common words at the start of a sentence (Will, Hope, April) are left out.
"""

from __future__ import annotations

GIVEN_NAMES = {
    ("female", "latin"): """
        Abigail Ada Adele Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alexis Alice Alicia Alina Alison Allison
        Alma Amalia Amanda Amber Amelia Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anita Anja Anke Ann Anna Anne
        Annette Annie Antonia Anya Ariana Astrid Audrey Aurora Ava Ayesha Barbara Beatrice Beatriz Becky Belinda Bernadette
        Bernice Bertha Beth Bethany Betty Beverly Birgit Bonnie Brenda Brianna Bridget Brigitte Brittany Camila Camille Candace
        Carina Carla Carmen Carol Carole Carolina Caroline Carolyn Carrie Catalina Catherine Cathy Cecilia Celeste Celia Céline
        Chantal Charlene Charlotte Chelsea Cheryl Chiara Chloe Christa Christiane Christina Christine Cindy Claire Clara Claudia
        Colleen Connie Constance Cristina Crystal Cynthia Dagmar Daniela Danielle Daphne Darlene Deanna Debbie Deborah Debra Delia
        Denise Diana Diane Dolores Donna Dora Doris Dorothy Edith Edna Eileen Elaine Eleanor Elena Elisa Elisabeth Elise Eliza
        Elizabeth Ella Ellen Elsa Elsie Emilia Emily Emma Erica Erika Erin Esmeralda Esther Ethel Eva Evelyn Fatima Fatma Felicia
        Fernanda Fiona Florence Frances Francesca Françoise Frida Gabriela Gabriele Gabrielle Gail Geraldine Gertrude Gina Giovanna
        Gisela Gladys Gloria Grace Greta Gretchen Guadalupe Gwendolyn Hanna Hannah Harriet Hazel Heather Heidi Heike Helen Helena
        Helga Henrietta Hilda Hildegard Ida Ilse Imani Ines Inge Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle Jacqueline
        Jana Jane Janet Janice Janine Jasmine Jean Jeanne Jeannette Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyn
        Johanna Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliet Justine Karen Karin Karina Karla Katarzyna Kate
        Katherine Kathleen Kathryn Kathy Katie Katja Katrina Kayla Kelly Kerstin Khadija Kimberly Kirsten Krista Kristen Kristin
        Kristina Krystyna Lara Larissa Laura Lauren Laurie Leah Leila Lena Leonie Leticia Lillian Linda Lindsay Lisa Lois Lorena
        Loretta Lorraine Louise Lucia Lucille Lucinda Lucy Luisa Luise Lydia Lynn Mabel Madeleine Madeline Madison Magdalena
        Małgorzata Mandy Manuela Marcella Margaret Margarita Marguerite Maria María Mariam Marian Mariana Marianne Marie Marilyn
        Marina Marion Marisol Marissa Marjorie Marlene Marsha Marta Martha Martina Mary Maryam Matilda Maureen Maxine Megan Melanie
        Melinda Melissa Mercedes Meredith Michelle Mildred Miranda Miriam Molly Monica Monika Monique Muriel Myrtle Nadia Nadine
        Nancy Naomi Natalia Natalie Natasha Nicole Nina Noemi Nora Norma Olga Olivia Ottilie Paige Paloma Pamela Patricia Paula
        Pauline Penelope Petra Phoebe Phyllis Priscilla Priya Rachel Ramona Raquel Rebecca Regina Renate Renée Rhonda Rita Roberta
        Rosa Rosalie Rosemarie Rosemary Roxanne Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Selma Shannon Sharon Sheila
        Shirley Sigrid Silvia Simone Sofia Sofie Sonia Sophia Sophie Stacy Stefanie Stella Stephanie Susan Susana Susanne Suzanne
        Sylvia Tabitha Tamara Tammy Tanya Tara Tatiana Teresa Teresita Thelma Theresa Tiffany Tina Tracy Trudy Uma Ursula Ute
        Valentina Valerie Vanessa Vera Verónica Veronica Victoria Viola Violeta Virginia Vivian Wanda Wendy Whitney Wilhelmina
        Wilma Ximena Yasmin Yolanda Yvette Yvonne Zainab Zoe""",
    ("male", "latin"): """
        Aaron Abdul Abdullah Abel Abraham Adam Adolf Adrian Ahmad Ahmed Akira Alan Albert Alberto Alejandro Alessandro Alex
        Alexander Alexandre Alfonso Alfred Alfredo Ali Allan Allen Alvin Amir Anders André Andreas Andrés Andrew Andrzej Andy Angelo
        Anthony Antoine Anton Antonio António Antônio Archibald Armando Arnold Arthur Arturo Axel Barack Barry Bartholomew Ben
        Benedict Benjamin Bernard Bernd Bernhard Björn Bob Boris Brad Bradley Brandon Brendan Brett Brian Bruce Bruno Bryan Byron
        Calvin Carl Carlo Carlos Cedric César Charles Charlie Chris Christian Christoph Christopher Clarence Claude Claus Clifford
        Clinton Clyde Colin Connor Craig Curtis Dale Damian Dan Daniel Darren Darryl Dave David Dennis Derek Dennison Dieter Diego
        Dirk Dmitri Dominic Donald Douglas Duncan Dustin Dwight Dylan Eberhard Edgar Edmund Eduardo Edward Edwin Elias Elijah Elliott
        Emil Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst Ethan Eugene Evan Fabian Federico Felipe Felix
        Ferdinand Fernando Fidel Floyd Francesco Francis Francisco François Franklin Franz Fred Frederick Friedrich Fritz Gabriel
        Gareth Gary Gavin Geoffrey Georg George Georges Gerald Gerard Gerhard Gilbert Giovanni Giuseppe Glenn Gordon Graham Greg
        Gregory Guido Guillermo Günter Günther Gustav Guy Hamid Hans Harald Harold Harry Harvey Hassan Hector Heinrich Heinz Helmut
        Henri Henry Herbert Herman Hermann Hiroshi Horst Howard Hubert Hugh Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Isaiah Ismail
        Ivan Jack Jackson Jacob Jacques Jaime Jake Jakob James Jan Jason Javier Jay Jeff Jeffrey Jeremy Jerome Jerry Jesse Jesús Jim
        Jimmy Joachim Joaquín Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jordan Jorge José Josef Joseph Joshua Juan
        Julian Julio Jürgen Justin Kai Karl Keith Kenneth Kenji Kevin Khalid Klaus Konrad Kurt Kyle Lars Laurence Lawrence Leo Leon
        Leonard Leonardo Leopold Leroy Leslie Lewis Liam Lloyd Logan Lorenzo Lothar Louis Luca Lucas Ludwig Luigi Luis Lukas Luke
        Luther Magnus Mahmoud Malcolm Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Marshall Martin Marvin Mateo
        Mathias Matteo Matthew Matthias Maurice Mauricio Max Maximilian Melvin Michael Michał Michel Miguel Mike Milton Mohamed
        Mohammad Mohammed Morris Moses Muhammad Mustafa Nathan Nathaniel Neil Nelson Nicholas Nick Nicolas Nigel Nikolai Nils Noah
        Norbert Norman Oliver Omar Oscar Oskar Otto Owen Pablo Paolo Pascal Patrick Paul Pavel Pedro Percy Pete Peter Philip Philipp
        Philippe Phillip Pierre Piotr Quentin Rafael Raj Rajesh Ralph Ramón Randall Randy Raúl Raymond Reginald Reinhard René Ricardo
        Richard Rick Robert Roberto Rodney Rodrigo Roger Roland Rolf Roman Ronald Ross Roy Rubén Rudolf Rudolph Rupert Russell Ryan
        Salvador Salvatore Sam Samuel Santiago Scott Sean Sebastian Sergei Sergio Seth Shane Shaun Siegfried Simon Stanley Stefan
        Stephen Steve Steven Stewart Stuart Sven Takashi Ted Terrence Terry Theodor Theodore Thomas Thorsten Tim Timothy Tobias Todd
        Tom Tomás Tomasz Tommy Tony Travis Trevor Troy Tyler Ulrich Umberto Uwe Victor Vikram Vincent Vincenzo Vladimir Volker Wallace
        Walter Warren Wayne Werner Wesley Wilfred Wilhelm William Willie Winston Wolfgang Xavier Yusuf Zachary""",
    ("female", "cyrillic"): """
        Алина Алиса Алла Анастасия Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения
        Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина
        Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    ("male", "cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид
        Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав""",
    ("female", "greek"): """
        Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα
        Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα""",
    ("male", "greek"): """
        Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ιωάννης
        Κωνσταντίνος Κώστας Μιχάλης Νικόλαος Νίκος Παναγιώτης Σπύρος Χρήστος""",
}
GIVEN = {name: names.split() for names in GIVEN_NAMES.values() for name in names.split()}
